"""Column expressions shared by every layer: money, dates, text and ids."""
