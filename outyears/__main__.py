from outyears.cli import main

main()
