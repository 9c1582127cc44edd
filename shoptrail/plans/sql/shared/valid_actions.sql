SELECT * EXCLUDE (is_valid, raw_row) FROM typed_actions WHERE is_valid
