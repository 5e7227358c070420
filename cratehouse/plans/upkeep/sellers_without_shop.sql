-- Sellers whom no shop names as its owner.
SELECT usr_id, username, name FROM app_user ANTI JOIN shop USING (usr_id) WHERE usr_type_id = 3
