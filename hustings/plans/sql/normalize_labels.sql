SELECT row_id, contest_id, entity, entity_norm FROM prepared
