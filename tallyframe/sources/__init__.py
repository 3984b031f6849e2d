"""Readers and writers: text lines, typed fields, key/value, tagged and small files,
SequenceFiles, fixed-width binary records, JDBC tables and ordered part files."""
