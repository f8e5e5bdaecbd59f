SELECT seq, reasons IS NULL AS accepted, reasons FROM {{checked_intake}}
