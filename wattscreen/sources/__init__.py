"""Raw input readers and storage for tables and reports."""
