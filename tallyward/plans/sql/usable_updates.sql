SELECT * FROM account_updates WHERE is_deleted OR risk_rating IN $valid_risk_ratings
