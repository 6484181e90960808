"""campusdw: a Spark warehouse for an online-learning site.

Raw daily logs of members, registrations, payments and quiz answers are
cleaned into partitioned tables, joined into member profiles, a versioned
payment history and a wide answer detail, and summarised into registration
and exam reports.  Every job is a DataFrame plan built from Spark's own
expressions; see the README for the list of jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
