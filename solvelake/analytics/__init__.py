"""Analytics on users, problems, contests and discussions, implemented as DataFrame transformations."""
