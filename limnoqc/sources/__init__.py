"""Reading and writing: declared schemas, files, databases, workbooks and stored tables."""
