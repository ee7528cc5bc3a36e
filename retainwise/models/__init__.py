"""The uplift learner (T-learner on Spark ML boosted trees) and stored training runs."""
