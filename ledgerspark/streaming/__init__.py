"""Incremental loading: statement files arriving in a folder, loaded once each."""
