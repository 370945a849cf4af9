"""Batch jobs that publish tables.

Each job takes a session, a data directory and an output directory, publishes a release there and
returns its main result, read back from that release. The output directory defaults to a new path
under the cluster's shared directory. An interrupted job is safe to rerun.
"""
