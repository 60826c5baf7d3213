length(regexp_replace(text, '^[$white_space]+|[$white_space]+\z', '', 'g')) >= 10
