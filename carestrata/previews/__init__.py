"""Previews that run a single loading or cleaning step over a whole table.

Use them to isolate the step that produced an unexpected silver value.
"""
