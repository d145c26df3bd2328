"""Readers and writers. Paths may be any URI supported by the cluster's Hadoop file systems."""
