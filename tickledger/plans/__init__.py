"""Job-level plans: loading runs, publishing views and the per-query jobs over a table folder."""
