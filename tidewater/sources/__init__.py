"""Sources: tables, text files, message topics and declared tables."""
