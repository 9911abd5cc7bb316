"""JSON documents: compiling schemaless files into a table, profiling their schema and exporting labels."""
