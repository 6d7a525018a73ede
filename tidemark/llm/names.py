"""Given names and titles by which persons are told in texts."""

from __future__ import annotations

#: Given names by gender and script. Names that are more often plain words at the start of a sentence (Will, May, Hope) are left out.
GIVEN_NAMES = {
    ("female", "latin"): """
        Abigail Ada Adriana Agnes Aisha Alejandra Alexandra Alexis Alice Alicia Alina Alison Allison Amanda Amber Amelia Amelie Amy Ana Anaïs Andrea Angela Angelika Anita Anja Anke Ann
        Anna Anne Annette Annie Antje Antonia Ariana Ashley Astrid Audrey Aurélie Ava Barbara Beate Beatrice Beatriz Bella Bernadette Beth Betty Beverly Bianca Birgit Blanca Brenda
        Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cécile Céline Chantal Charlotte Cheryl Chloe Chloé Christa Christiane Christina Christine
        Cindy Claire Clara Claudia Clémence Concepción Corinne Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Elena
        Eleanor Elisa Elisabeth Élise Elizabeth Elke Ella Ellen Élodie Emilia Emily Emma Erika Esther Eva Evelyn Fatima Fernanda Fiona Florence Frances Franziska Françoise Friederike Gabriela
        Gabriele Geneviève Gisela Gloria Grace Greta Gudrun Hannah Hanna Heather Heike Heidi Heike Helen Helena Hélène Helga Ida Ines Inés Inge Ingrid Irene Iris Irma Isabel Isabella Isabelle
        Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jennifer Jessica Joan Johanna Josefina Joyce Juana Judith Judy Julia Juliane Julie Juliette Karen Karin Katharina Katherine Kathleen Kathryn
        Katja Katrin Kelly Kerstin Kim Kimberly Laura Lauren Laurence Lea Léa Lena Leonie Leticia Lilian Lina Linda Lisa Lori Louise Lucia Lucía Lucie Lucy Luise Luisa Madison Manon Manuela Marcela Margaret
        Margarita Margot Marguerite Maria María Mariana Marie Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mireille Mónica Monica Monika Monique
        Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olivia Olga Pamela Patricia Paula Pauline Petra Pilar Rachel Raquel Rebecca Regina Renate Rita Rocío Rosa Rosemary Ruth
        Sabine Sabrina Samantha Sandra Sandrine Sara Sarah Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stephanie Stéphanie Susan Susana Susanne Svenja Sylvia Sylvie
        Tamara Tanja Teresa Thérèse Theresa Tiffany Tina Ulrike Ursula Ute Valentina Valérie Vanessa Vera Verónica Veronica Veronika Véronique Victoria Virginia Virginie Vivian Wendy Ximena Yolanda Yvonne Zoe""".split(),
    ("male", "latin"): """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Alfredo Ali Álvaro Andreas Andrés Andrew André Ángel Anthony Anton Antoine Antonio Armin Arnaud Arthur
        Arturo Austin Axel Bastien Ben Benjamin Benoît Bernard Bernd Bill Björn Bob Brandon Brian Bruce Bruno Bryan Carl Carlos Cédric Cesar César Charles Chris Christian Christoph Christophe Christopher Claude Clemens
        Craig Damien Daniel David Denis Dennis Didier Diego Dieter Dirk Dominik Dominique Donald Douglas Dylan Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erich Ernst Esteban Ethan Étienne Eugene Fabian Fabien
        Federico Felipe Felix Félix Fernando Florian Francis Francisco François Frank Franz Fred Frédéric Friedrich Gabriel Gary Geoffrey Georg George Georges Gérard Gerald Gerhard Gilles Gonzalo Greg Gregory Guillaume Guillermo
        Günter Günther Gustav Hans Harald Harold Harry Hartmut Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Horst Hugo Ian Ignacio Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeff Jeffrey
        Jens Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Joe Joel Johannes John Jonas Jonathan Jordan Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Karl Keith Kenneth Kevin Klaus Kurt Kyle
        Lars Laurent Lawrence Léon Leon Leonardo Liam Logan Louis Luca Lucas Luis Lukas Lutz Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Mathieu Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mike
        Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nicolás Niklas Noah Norbert Olaf Oliver Olivier Oscar Óscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Quentin Rafael Rainer Ralf Ralph Ramón Raphaël Raúl Raymond
        Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Romain Ronald Roy Rudolf Russell Ryan Samuel Santiago Scott Sean Sébastien Sebastian Sergio Serge Simon Stefan Stephan Stéphane Stephen Steve Steven Sven
        Théo Theodor Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Tyler Udo Ulrich Uwe Vicente Victor Víctor Vincent Volker Walter Wayne Werner Wilhelm William Wolfgang Xavier Yann Yves Zachary""".split(),
    ("female", "cyrillic"): """
        Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кира Клавдия
        Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Милана Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Римма Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""".split(),
    ("male", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий
        Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Ярослав""".split(),
}
#: Titles that stand before a person's name, whatever the name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Madame Mme Monsieur Mlle Sr Sra Señor Señora Don Doña Г-н Г-жа Господин Госпожа".split()
