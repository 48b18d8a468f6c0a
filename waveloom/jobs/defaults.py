"""Default saved requests, column patterns and status codes used by the jobs."""

# Names of saved requests.
BATCH = "batch"
EXPLORE = "explore"
HOUSING = "housing"

# Marital status, age and household income; spouse and respondent race; total, durable and non-durable
# spending and total consumption.
CORE_PATTERNS = ("r*mstat", "r*agey_b", "h*itot")
RACE_PATTERNS = ("s*racem", "r*racem")
SPENDING_PATTERNS = ("h*ctots", "h*cdurs", "h*cndur", "h*ctotc")

# Categorical features that the wide releases store as codes.
CODED_FEATURES = ("ragender", "raracem", "sracem", "riwstat", "rmstat", "rshlt")

# Interview status codes of the wide release.
INTERVIEWED = 1
ALIVE_WITHOUT_INTERVIEW = 4
DEAD = (5, 6)
