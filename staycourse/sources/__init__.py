"""Read source data and write tables, reports and logs."""
