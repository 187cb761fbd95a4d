"""Plans over the star: the build, queries, checks and jobs."""
