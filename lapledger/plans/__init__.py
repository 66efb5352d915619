"""The racing jobs. Each takes a session and a data folder and returns a DataFrame.

Jobs that store something also take ``out_dir``; without it they write to a new folder inside the
cluster's shared folder. The ``sql`` module of each package states the same results in DuckDB SQL,
and the tests compare the two.
"""
