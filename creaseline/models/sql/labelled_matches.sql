SELECT *, batting_first_won::INTEGER AS label FROM match_set WHERE batting_first_won IS NOT NULL
