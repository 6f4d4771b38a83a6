"""Reports and jobs that apply operators to stored tables, with one subpackage per finance domain.

A *report* takes ``(spark, data_dir)`` and returns a DataFrame without publishing anything. A *job*
also takes ``output_dir``, validates its inputs, publishes its tables there as one revision and
returns its main result. If ``output_dir`` is omitted, it uses a new location in the shared folder.
"""
