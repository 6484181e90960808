"""Jobs: each reads raw tables under a root folder and returns or writes DataFrames."""
