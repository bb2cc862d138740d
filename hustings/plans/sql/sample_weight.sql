SELECT row_id, contest_id, sample_size, weight FROM prepared
