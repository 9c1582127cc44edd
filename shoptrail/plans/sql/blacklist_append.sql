SELECT * FROM extended_blacklist
