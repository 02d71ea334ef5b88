"""Named jobs.  Each job reads the tables it needs from a folder of tables
(``<name>.parquet`` per table) and returns a DataFrame; jobs that write put
their files in a fresh run folder under the session's shared folder."""
