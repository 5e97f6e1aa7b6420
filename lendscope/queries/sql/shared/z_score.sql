if(min(x) OVER peers < max(x) OVER peers, (x - avg(x) OVER peers) / stddev_samp(x) OVER peers, x * 0)
