SELECT * FROM asset_updates
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY changed_at DESC, update_id DESC) = 1
