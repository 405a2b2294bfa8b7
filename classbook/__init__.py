"""classbook: multi-tenant gym and studio data work on Spark.

Weekly class schedules, staff rosters, catalogue lookups, request validation and
batch table changes, expressed as DataFrame plans over whole tables so that one
job serves every tenant at once.
"""

__version__ = "0.1.0"
