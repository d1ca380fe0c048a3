"""The numpy data structures that tasks build from, and apply to, their own bounded share of the rows."""
