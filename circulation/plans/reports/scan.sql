SELECT * FROM {{overdue_fee}}
