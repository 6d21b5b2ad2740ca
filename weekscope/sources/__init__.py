"""Inputs and outputs: declared schemas, readers, table sinks and the run history store."""
