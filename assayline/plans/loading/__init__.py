"""Load parsed rows into tables, export workbooks and archive source files."""
