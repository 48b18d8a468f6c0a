"""Tables that are updated incrementally as survey lines arrive.

Lines may arrive years late, so this package does not use watermarks. Late data is never dropped, and results do not
depend on arrival order or micro-batch boundaries.
"""
