-- All eligible films. They are the sample while there are at most 10,000.
SELECT id, vote_average, popularity FROM {{films}} WHERE vote_average IS NOT NULL AND popularity IS NOT NULL
