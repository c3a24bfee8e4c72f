"""Compositions of operators into the jobs a data team runs."""
