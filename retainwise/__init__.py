"""retainwise: churn and uplift analytics for member outreach, built on Spark.

From a member table and three activity logs (app use, web visits, claims) the
library builds per-member features, learns which page titles go with churn,
trains one retention model for contacted and one for uncontacted members
(a T-learner), scores how much outreach would help each member, picks how many
members to contact and writes a ranked outreach list, with lift and
classification reports.  Every step is a Spark DataFrame plan or a Spark ML
estimator; member-sized data never passes through the Spark driver.
"""

__version__ = "0.1.0"
