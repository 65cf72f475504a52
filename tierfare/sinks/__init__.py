"""Writers: lookup tables, the tier report, capped bucket files and published tables.

Every writer produces a new version folder and publishes it with an
append-only commit record, so a reader sees either the previous or the new
output and nothing is ever deleted in place.
"""
