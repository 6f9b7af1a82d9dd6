"""Jobs: each reads the stored tables of a data folder, runs operators,
writes its result table where the job calls for one, and returns it."""
