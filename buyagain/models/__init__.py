"""Model matrix, learners, scoring and model inspection on Spark MLlib."""
