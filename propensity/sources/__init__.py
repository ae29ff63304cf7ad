"""Reading campaigns and catalogs from files and databases, and writing reports."""
