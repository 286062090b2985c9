SELECT * FROM $register_merge_updates
