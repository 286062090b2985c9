SELECT * FROM $structuring_flags
