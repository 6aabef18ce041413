"""Column expressions shared by the jobs: vocabulary, numbers, game clock."""
