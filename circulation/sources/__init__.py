"""Table readers, and atomic writers that keep interrupted jobs from publishing partial output."""
