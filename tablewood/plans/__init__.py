"""Jobs that compose operators into pipelines for passengers, incidents and their lookup tables.

Functions whose first parameters are ``spark`` and ``data_dir`` read Parquet tables from that
directory and return their result. Those that also write data take an ``output`` path, which
defaults to a new directory under the cluster's shared folder.
"""
