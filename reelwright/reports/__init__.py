"""Film rankings, searches, leaderboards and chart data."""
