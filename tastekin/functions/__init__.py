"""Column expressions for rating arithmetic, text fields and UTC dates."""
