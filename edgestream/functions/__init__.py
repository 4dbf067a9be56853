"""Column expressions shared by the operators: windows, label lists, durations, times, ids, JSON."""
