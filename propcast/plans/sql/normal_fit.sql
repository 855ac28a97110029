-- Normal fit of quarterback passing yards (population sigma).
SELECT avg(passing_yards) AS mu, stddev_pop(passing_yards) AS sigma, count(passing_yards) AS n
FROM player_weekly WHERE position = 'QB' AND attempts > 10 AND passing_yards > 0
