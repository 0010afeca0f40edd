"""Column expressions shared by every table builder: text scrubbing, URL cleaning,
lenient casts, entity keys and HTML fragment helpers."""
