"""Readers for tables, directories, web pages, archives, CSV files and workbooks."""
