"""Individual report transformations exposed as standalone jobs.

Use these to debug an unexpected report value. Each job applies one step to the full table, usually returning
its input alongside its output. They call the same functions and operators as the reports.
"""
