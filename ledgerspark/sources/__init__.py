"""Sources: stored tables, raw statement rows, statement files and their layouts."""
