SELECT bool_and(passed OR severity = 'WARNING') FROM $validation_after_quarantine
