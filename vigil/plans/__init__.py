"""Plans: the shipped rule pack and the jobs that run checks, scores and reports end to end."""
