"""Build and maintain the version history of a music catalog's tracks on Spark."""
