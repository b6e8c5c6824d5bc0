"""Team ratings.

Both ratings decompose into independent groups of teams. Group sizes are computed first: groups that fit
in a single task are solved with NumPy, and larger ones with distributed joins. Both give the same result.
"""
