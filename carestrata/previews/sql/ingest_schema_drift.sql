SELECT * EXCLUDE (feed) FROM landing_header_drift WHERE feed = 'medicare'
