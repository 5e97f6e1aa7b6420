list_position(['Low Risk', 'Medium Risk', 'High Risk'], risk_category)
