"""Table writers: idempotent appends, key merges and output folders."""
