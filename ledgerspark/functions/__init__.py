"""Column expressions shared by the jobs: parsing, names, narration rules, ordering."""
