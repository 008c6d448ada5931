"""Named queries: end-to-end plans that read a directory of tables and return one result.

Every public function in these modules takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame. Queries that write tables also take ``output_dir``, the target warehouse. If it
is omitted, a new warehouse is created in the cluster's shared directory.
"""
