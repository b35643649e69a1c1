"""Table operators of the planning reports.

Each function takes DataFrames whose code columns are already in canonical
form (see :func:`pmforge.sources.normalise_codes`) and returns a lazy
DataFrame; nothing is collected to the driver.
"""
