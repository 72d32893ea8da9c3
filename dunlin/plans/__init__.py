"""Jobs that run the stages and update the stored tables: individual loads, the daily run, backfills and maintenance."""
