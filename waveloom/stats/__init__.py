"""Panel survey statistics: weights, fixed effects, response and income models, segments and imputation.

Person-level computations run on Spark. The driver only solves on aggregates whose size depends on the number of
waves, categories or variables, and that size is checked.
"""
