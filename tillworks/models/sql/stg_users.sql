SELECT * EXCLUDE (password_salt, password_hash) RENAME (shipping_street_ddress AS shipping_street_address)
FROM raw_users
